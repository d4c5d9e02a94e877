"""Reading, parsing and writing facts, labels and feature matrices."""
