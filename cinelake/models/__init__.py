"""Models that impute missing catalogue values or recommend additions to the catalogue.

Per-person and per-word parameters are stored in DataFrames and applied with joins. Only a few
coefficients are ever collected to the driver.
"""
