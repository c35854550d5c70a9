"""Whole jobs built from the operators: crawl to topic, topic to staging, staging to main."""
