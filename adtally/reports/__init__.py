"""Reports over typed ad rows. Every function takes and returns DataFrames."""
