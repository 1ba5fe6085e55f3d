"""Column expressions: value cleaning, name normalisation, classes, colours, grid geometry."""
