"""DataFrame -> DataFrame transformations and reports."""
