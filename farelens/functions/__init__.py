"""Column -> Column building blocks: text parsing, trip arithmetic and geometry."""
