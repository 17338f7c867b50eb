"""Port and city profiles, and correlations between resident and traveller diversity."""
