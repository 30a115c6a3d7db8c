"""Row-level column expressions for transforming and tokenizing text."""
