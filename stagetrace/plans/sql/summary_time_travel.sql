SELECT * EXCLUDE (version) FROM summary_versions WHERE version = 2
