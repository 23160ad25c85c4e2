"""Plans: the layered models, the marts, the health reports, the check suite and the build."""
