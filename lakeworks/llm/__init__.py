"""Preparation of text, vectors, pages and chats for training language models."""
