"""Generic DataFrame transformations that take column names and are independent of any particular dataset."""
