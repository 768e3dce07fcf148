"""Column expressions: count formatting, legend labels and badge documents."""
