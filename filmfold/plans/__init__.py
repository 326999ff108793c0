"""Jobs that chain operators into layers, write them and return their results."""
