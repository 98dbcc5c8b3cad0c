"""DataFrame-to-DataFrame operators: cleaning, matching, merging, counting."""
