"""DataFrame-to-DataFrame transformations, independent of any job's input and output paths."""
