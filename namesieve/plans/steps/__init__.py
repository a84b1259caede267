"""Individual pipeline steps, exposed for inspecting intermediate results."""
