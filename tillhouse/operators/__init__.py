"""Generic DataFrame operators, independent of the retail domain and the storage layer."""
