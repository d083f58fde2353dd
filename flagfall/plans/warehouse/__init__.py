"""Full warehouse builds, and sampling for low-cost test builds."""
