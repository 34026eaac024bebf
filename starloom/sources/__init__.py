"""Readers for the order extract and the note feed, and the versioned warehouse store."""
