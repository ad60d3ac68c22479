"""Column functions for text, JSON, timestamps, URLs, spherical geometry and the H3 grid."""
