"""Graph algorithms on the route network, implemented as joins iterated to convergence."""
