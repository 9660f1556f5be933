"""Reading the order tables and channel folders, writing channels."""
