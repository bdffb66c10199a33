"""Copy, compare and repair table data, as opposed to metadata."""
