"""Ready-made queries over the taxi trip, zone, trip text, employee and event tables."""
