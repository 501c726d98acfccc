"""Reading the raw catalogue and stored tables, and writing tables back."""
