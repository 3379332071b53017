"""Models: trained with MLlib, stored as tables, scored as SQL expressions and explained in Arrow batches."""
