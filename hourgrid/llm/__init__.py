"""Training-data operators over tables of texts: cleaning, scoring, counting and packing."""
