"""Tag-based column masking according to the reader's clearance."""
