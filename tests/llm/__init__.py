"""Tests for the corpus operators. All texts, chats and URLs are synthetic."""
