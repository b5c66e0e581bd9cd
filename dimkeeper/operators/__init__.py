"""DataFrame-to-DataFrame operators of the dimension load."""
