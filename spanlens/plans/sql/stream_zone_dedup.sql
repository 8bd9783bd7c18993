SELECT DISTINCT * FROM zones
