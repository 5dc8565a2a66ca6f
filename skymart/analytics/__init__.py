"""Reports on traffic, on-time performance and the epidemic's impact on both."""
