"""The restartable end-to-end pipeline and log analysis of previous runs."""
