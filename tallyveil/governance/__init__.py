"""Data governance: role inheritance, access audits, tag lineage and linked accounts."""
