"""Image processing jobs for metadata, pixels, palettes and the photo catalog."""
