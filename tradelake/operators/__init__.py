"""DataFrame -> DataFrame transformations of the import flow."""
