"""DataFrame-in, DataFrame-out analyses. Every function is lazy: it only builds a plan."""
