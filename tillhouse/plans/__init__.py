"""Pipeline steps that build the retail warehouse, and the refresh job that runs them in order."""
