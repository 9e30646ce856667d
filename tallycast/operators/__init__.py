"""DataFrame transformations for cleaning, panels, features, evaluation and forecast reports."""
