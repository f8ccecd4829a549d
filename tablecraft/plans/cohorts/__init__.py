"""Home-market segmentation and monthly cohort conversion analysis for shop users."""
