"""Jobs over the name register, composed from the operators."""
