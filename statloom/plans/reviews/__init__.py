"""Term statistics for labelled reviews and a naive Bayes classifier that predicts positive ratings."""
