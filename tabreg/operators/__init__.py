"""DataFrame operators of the regression study."""
