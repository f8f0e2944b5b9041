"""Operators that prepare language-model training data from tables of texts, vectors and chats."""
