"""DataFrame → DataFrame transforms; each works on batch input and, where noted, on streams."""
