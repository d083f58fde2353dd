"""Network analysis of the zone graph, with known zones as nodes and trips as edges."""
