"""Models built from the logs. Each is trained on the cluster, saved, and loaded again for scoring."""
