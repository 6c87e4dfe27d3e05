"""Report jobs. Each job builds lazy DataFrames, one per report section."""
