"""Name → job function, for the command line and the tests.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from parcelkit.plans import (
    comparables,
    drift,
    eda,
    exchange,
    features,
    leaderboard,
    listings,
    market,
    models,
    name_suggestions,
    premiums,
    price_index,
    refresh,
    repair,
    same_homes,
)
from parcelkit.streaming import ingest

JOBS = {
    "clean_flats": listings.clean_flats,
    "clean_houses": listings.clean_houses,
    "combine_listings": listings.listings,
    "clean_society_names": listings.clean_society_names,
    "quarantine_bad_ads": listings.quarantine_bad_ads,
    "sample_listings": listings.sample_listings,
    "duplicate_ads": eda.duplicate_ads,
    "sector_price_summary": eda.sector_price_summary,
    "distinct_sectors": eda.distinct_sectors,
    "sector_price_trend": eda.sector_price_trend,
    "price_correlation_ranking": features.price_correlation_ranking,
    "fix_audit": repair.fix_audit,
    "top_priced_listings": eda.top_priced_listings,
    "column_summary": eda.column_summary,
    "category_shares": eda.category_shares,
    "society_frequency_bands": eda.society_frequency_bands,
    "describe_numeric": eda.describe_numeric,
    "price_quantiles": eda.price_quantiles,
    "approx_price_quantiles": eda.approx_price_quantiles,
    "price_shape": eda.price_shape,
    "price_bins": eda.price_bins,
    "price_histogram": eda.price_histogram,
    "price_density": eda.price_density,
    "box_stats_by_type": eda.box_stats_by_type,
    "group_price_stats": eda.group_price_stats,
    "crosstab_counts": eda.crosstab_counts,
    "pivot_mean_price": eda.pivot_mean_price,
    "correlation_matrix": eda.correlation_matrix,
    "pair_density": eda.pair_density,
    "top_society_cumulative_share": eda.top_society_cumulative_share,
    "price_ecdf": eda.price_ecdf,
    "iqr_outliers": eda.iqr_outliers,
    "repair_area_units": eda.repair_area_units,
    "area_per_room_screen": eda.area_per_room_screen,
    "bootstrap_price_intervals": eda.bootstrap_price_intervals,
    "profile_listings": eda.profile_listings,
    "listing_profile_report": eda.listing_profile_report,
    "association_matrix": eda.association_matrix,
    "extract_areas": features.extract_areas,
    "additional_room_flags": features.additional_room_flags,
    "age_possession_classes": features.age_possession_classes,
    "furnishing_counts": features.furnishing_counts,
    "kmeans_elbow": features.kmeans_elbow,
    "furnishing_clusters": features.furnishing_clusters,
    "fill_features_from_projects": features.fill_features_from_projects,
    "amenity_matrix": features.amenity_matrix,
    "luxury_scores": features.luxury_scores,
    "luxury_and_floor_bands": features.luxury_and_floor_bands,
    "engineer_features": features.engineer_features,
    "apply_ad_fixes": repair.apply_ad_fixes,
    "treat_outliers": repair.treat_outliers,
    "area_ratio_medians": repair.area_ratio_medians,
    "impute_built_up_area": repair.impute_built_up_area,
    "impute_age_by_mode": repair.impute_age_by_mode,
    "impute_listings": repair.impute_listings,
    "build_model_table": repair.build_model_table,
    "ordinal_codes": repair.ordinal_codes,
    "standardize_numeric": repair.standardize_numeric,
    "sector_target_encoding": repair.sector_target_encoding,
    "holdout_split": repair.holdout_split,
    "ingest_listing_stream": ingest.ingest_listing_stream,
    "scrape_volume_by_day": ingest.scrape_volume_by_day,
    "linear_price_fit": models.linear_price_fit,
    "ridge_price_fit": models.ridge_price_fit,
    "lasso_price_fit": models.lasso_price_fit,
    "decision_tree_price_model": models.decision_tree_price_model,
    "random_forest_price_model": models.random_forest_price_model,
    "gbt_price_model": models.gbt_price_model,
    "extra_trees_price_model": models.extra_trees_price_model,
    "regularized_boosting_price_model": models.regularized_boosting_price_model,
    "adaboost_price_model": models.adaboost_price_model,
    "svr_price_model": models.svr_price_model,
    "mlp_price_model": models.mlp_price_model,
    "linear_price_leaderboard": leaderboard.linear_price_leaderboard,
    "shap_importance": models.shap_importance,
    "consensus_importance": models.consensus_importance,
    "cross_validate_price": models.cross_validate_price,
    "train_price_model": models.train_price_model,
    "predict_prices": models.predict_prices,
    "price_insights": models.price_insights,
    "effect_sizes": models.effect_sizes,
    "standardized_coefficients": models.standardized_coefficients,
    "tree_importances": models.tree_importances,
    "recursive_feature_elimination": models.recursive_feature_elimination,
    "pca_components": models.pca_components,
    "permutation_importance": models.permutation_importance,
    "feature_ablation": models.feature_ablation,
    "mispriced_listings": models.mispriced_listings,
    "listing_price_history": market.listing_price_history,
    "asking_vs_catalogue_price": market.asking_vs_catalogue_price,
    "refresh_model_data": refresh.refresh_model_data,
    "value_by_comparables": comparables.value_by_comparables,
    "exchange_listings_csv": exchange.exchange_listings_csv,
    "same_home_ads": same_homes.same_home_ads,
    "amenity_premiums": premiums.amenity_premiums,
    "quality_adjusted_price_index": price_index.quality_adjusted_price_index,
    "request_drift_report": drift.request_drift_report,
    "suggest_project_names": name_suggestions.suggest_project_names,
}
