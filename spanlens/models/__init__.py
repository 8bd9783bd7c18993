"""Models trained across captures: nearest neighbours, clustering, scene labels, frame cost and anomaly detection."""
