"""Multi-step jobs: warehouse build, version merge, join sizing."""
