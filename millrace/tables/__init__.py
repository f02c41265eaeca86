"""Storage layer: catalog tables and scratch files in the cluster's shared directory."""
