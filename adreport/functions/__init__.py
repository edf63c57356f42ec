"""Row-level expressions that involve no shuffles or I/O."""
