"""Parse lines of text into typed, validated report rows with named fields."""
