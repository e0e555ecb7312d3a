"""Composite batch jobs: conversion, archiving, publishing and ingestion."""
