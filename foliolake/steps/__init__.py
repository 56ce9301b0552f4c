"""Individual job steps exposed as standalone queries, for inspecting intermediate results."""
