"""Writers for the cleaners' outputs: files per type and window, and Kafka."""
