"""Product engagement analytics from login events: login demand and user adoption."""
