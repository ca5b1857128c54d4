"""Readers: tables, line files, directory trees and binary key/value records."""
