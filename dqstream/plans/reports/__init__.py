"""Reports over Silver and the metrics log."""
