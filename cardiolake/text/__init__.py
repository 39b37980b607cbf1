"""Sentiment classification for short texts: tokenization, TF-IDF and naive Bayes."""
