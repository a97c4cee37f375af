"""Jobs that update tables incrementally and build their change histories."""
