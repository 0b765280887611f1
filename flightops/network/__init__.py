"""Graph analyses of the route network and the links between passengers."""
