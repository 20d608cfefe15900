"""Fair price estimation and models that impute missing ad attributes."""
