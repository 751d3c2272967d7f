"""Library tests. Tests that need the sample tables read them from ``TEST_DATA_DIR``."""
