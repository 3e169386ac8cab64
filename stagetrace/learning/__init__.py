"""Jobs that train models on historical plant data and use them to score products or readings."""
