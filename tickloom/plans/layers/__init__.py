"""Build and maintain the medallion layers: raw Bronze, typed Silver and aggregated Gold."""
