"""Graph algorithms over the user messaging network."""
