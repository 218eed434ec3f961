"""Table definitions, transformations and storage for the star schema."""
